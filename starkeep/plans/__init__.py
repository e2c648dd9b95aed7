"""Load plans: jobs that modify a warehouse and publish their changes atomically."""
