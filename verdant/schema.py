"""Fixed names, layouts and constants shared by every operator."""

from __future__ import annotations

# The 14 numeric page features, in the order the input files carry them.
FEATURES = [
    "category_score",
    "avg_link_len",
    "link_ratio",
    "compression_ratio",
    "embed_ratio",
    "frame_based",
    "html_ratio",
    "image_ratio",
    "is_news",
    "front_page",
    "alnum_chars",
    "link_count",
    "url_words",
    "spelling_ratio",
]

# Field layout of a landed delimited line: url, page id, page text,
# category, the 14 features, then the label (labelled files only).
LABELED_FIELDS = ["url", "page_id", "boilerplate", "category", *FEATURES, "label"]
UNLABELED_FIELDS = LABELED_FIELDS[:-1]
CATEGORY_FIELD = 3
FIRST_FEATURE_FIELD = 4

# Class names written on prediction lines: 0 is ephemeral, 1 is evergreen.
CLASS_NAMES = {0: "暫時性網頁(ephemeral)", 1: "長青網頁(evergreen)"}
# A prediction line is LINE_PREFIX + url + LINE_SEPARATOR + class name.  The
# prefix starts with one space; its colon is full-width and followed by two
# spaces, while the separator's colon is ASCII.
LINE_PREFIX = " 網址：  "
LINE_SEPARATOR = "==>預測:"

# Default model: 5 iterations, step 50, half-sized mini-batches.
DEFAULT_ITERATIONS = 5
DEFAULT_STEP = 50.0
DEFAULT_FRACTION = 0.5
DEFAULT_SEED = 42
# Stop once the weight change is below this share of the weight norm.
CONVERGENCE_TOL = 0.001

# Tuning grid; grid_pos counts with iterations slowest and fraction fastest.
GRID_ITERATIONS = (1, 3, 5, 10)
GRID_STEPS = (10.0, 50.0, 100.0)
GRID_FRACTIONS = (0.5, 0.8, 1.0)

# Split thresholds on the unit hash: train below 0.8, validation below 0.9.
TRAIN_SHARE = 0.8
VALIDATION_SHARE = 0.1

SPLITS = ("train", "validation", "test")


def grid() -> list[tuple[int, int, float, float]]:
    """All (grid_pos, num_iterations, step_size, mini_batch_fraction)."""
    out = []
    for it in GRID_ITERATIONS:
        for step in GRID_STEPS:
            for frac in GRID_FRACTIONS:
                out.append((len(out), it, step, frac))
    return out
