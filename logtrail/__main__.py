from logtrail.plans.launcher import main

main()
