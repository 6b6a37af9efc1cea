from slatehouse.cli import main

raise SystemExit(main())
