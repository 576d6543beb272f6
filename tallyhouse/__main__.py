from tallyhouse.cli import main

raise SystemExit(main())
