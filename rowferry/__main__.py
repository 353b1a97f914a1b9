from rowferry.cli import main

raise SystemExit(main())
