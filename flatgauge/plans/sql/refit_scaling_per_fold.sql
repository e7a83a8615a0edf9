WITH folds AS MATERIALIZED (SELECT listing_id, fold AS own_fold FROM $assign_group_folds),
training_values AS (
    FROM (SELECT *, unnest((SELECT list(DISTINCT own_fold) FROM folds)) AS fold FROM folds)
    JOIN $_numeric_features USING (listing_id)
    WHERE fold <> own_fold
)
SELECT fold, feature, n_train, fill_value, center, spread FROM $_fitted_scaling
