from cuverie.cli import main

main()
