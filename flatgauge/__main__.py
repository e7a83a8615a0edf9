from flatgauge.cli import main

raise SystemExit(main())
