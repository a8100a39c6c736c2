"""Table builders and jobs: silver cleansing, the gold star, reports and checks."""
