from pricepaths.jobs import main

main()
