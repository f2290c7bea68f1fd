"""End-to-end plans: the monthly build, its reports and the jobs around them."""
