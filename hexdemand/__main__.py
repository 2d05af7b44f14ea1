from hexdemand.cli import main

main()
