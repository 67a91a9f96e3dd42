"""Model solutions and the self-checks that learners use to assess their work against them."""
