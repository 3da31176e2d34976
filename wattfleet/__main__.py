from wattfleet.cli import main

main()
