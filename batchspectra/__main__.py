from batchspectra.cli import main

main()
