from ledger_metrics.cli import main

main()
