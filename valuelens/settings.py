"""Defaults shared by the operators; each is also an argument where it is used."""

# The four benchmark suites a score may name, in the column order of the
# benchmark matrix.
SUITES = ("MMLU", "HumanEval", "MATH", "GPQA")

# Default suite-to-category mapping, used when no mapping table is given.
CATEGORY_OF_SUITE = {
    "HumanEval": "coding",
    "MMLU": "reasoning",
    "GPQA": "reasoning",
    "MATH": "math",
}

# Business order of the categories in the reports.
CATEGORY_ORDER = ("coding", "reasoning", "math")

# Default price tiers: (label, inclusive upper bound of blended cost); the
# last tier has no bound.
TIERS = (("budget", 1.50), ("mid", 5.00), ("premium", None))

# Label of suites that map to no category.
UNMAPPED_CATEGORY = "other"

TOP_K = 3
CAP_PERCENTILE = 90.0
BOOTSTRAP_REPLICATES = 200
BOOTSTRAP_SEED = 0
DEFAULT_CURRENCY = "USD"

# A score recorded more than this many days before it landed counts as late.
LATE_DAYS = 90

# Characters that count as one token where a text's real tokens are unknown.
CHARS_PER_TOKEN = 4

# A lookup table is broadcast to every task only when it has at most this
# many rows; larger ones take a shuffle join.
BROADCAST_ROW_LIMIT = 100_000
