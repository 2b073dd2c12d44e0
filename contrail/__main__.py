from contrail.plans.jobs import main

main()
