"""Business and modelling defaults. Each can be overridden through a function parameter."""

# A customer who does not order again within this many days has churned.
HORIZON_DAYS = 60

# Fraction of customers held out for testing, and number of cross-validation folds for the rest.
TEST_FRACTION = 0.2
NUM_FOLDS = 5
SEED = 42

# Maximum number of customers used to train a random forest.
FOREST_ROWS = 100_000

# Number of customer buckets for stored orders and alert state. Use about one per GB at scale.
STORE_BUCKETS = 16

# Minimum number of scored customers for a segment's metrics to be meaningful.
MIN_SUPPORT = 10

# Churn probability at or above which marketing treats a customer as at risk.
RISK_THRESHOLD = 0.35
