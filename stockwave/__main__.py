from stockwave.cli import main

main()
