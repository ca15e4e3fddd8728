from barcast.cli import main

raise SystemExit(main())
