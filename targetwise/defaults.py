"""Default parameters of the targeting job.

These values fix what a run computes, so changing one changes results.
"""

# Last day of a training window (the run's anchor day).
ANCHOR_DAY = "2020-10-31"
# Daily snapshots pooled into one training window.
WINDOW_DAYS = 10
# Day spacing of the legacy strided window.
LEGACY_STRIDE = 3
# Negatives kept per positive after downsampling.
NP_RATIO = 2.0
# Seed of every random draw.
SEED = 42
# Share of examples held out as the test set, before balancing.
TEST_SHARE = 0.05
# Share of the balanced remainder used for validation.
VALIDATION_SHARE = 0.2
# Profile features that travel with every example.
PROFILE_FEATURES = ("age_range", "gender")
# Text and numeric features of models that also look at a user's behaviour.
BEHAVIOUR_FEATURES = (*PROFILE_FEATURES, "tenure_days", "sessions_7d", "orders_90d", "spend_30d")
# Value that replaces a missing profile feature.
FILL_VALUE = "unknown"
# Prefix of the per-category label columns in the snapshot table.
LABEL_PREFIX = "label_"
# Boosted-tree settings of the production model.
GBT_PARAMS = {"maxDepth": 12, "maxIter": 210, "maxBins": 32, "minInstancesPerNode": 512}
# Trainer resources of the production model. A cache of node ids would cost every level of a tree more than it saves.
GBT_RESOURCES = {"maxMemoryInMB": 2048}
# Names of the three splits, in report order.
SPLITS = ("train", "validation", "test")
