from skyledger.cli import main

raise SystemExit(main())
