from quotemarket.cli import main

main()
