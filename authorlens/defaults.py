"""Constants of the author-segmentation workload, kept in one place.

Every operator takes these as default arguments, so the same code can segment
other entities by activity and category by passing different values.
"""

from __future__ import annotations

# Language names (lower-cased) that keep their own category, in the order the
# extraction lists them, and the feature column each one feeds.
LISTED_LANGUAGES = (
    "javascript", "python", "ruby", "java", "php", "c++", "css", "c#", "go",
    "c", "typescript", "shell", "swift", "scala", "objective-c",
)
LANGUAGE_COLUMN = {
    "c": "c",
    "c#": "csharp",
    "c++": "cplusplus",
    "css": "css",
    "go": "go",
    "java": "java",
    "javascript": "javascript",
    "objective-c": "objectivec",
    "php": "php",
    "python": "python",
    "ruby": "ruby",
    "scala": "scala",
    "shell": "shell",
    "swift": "swift",
    "typescript": "typescript",
}
# Category label and feature column for every language outside the list.
OTHER_LABEL = "Other"
OTHER_COLUMN = "other"

# The 16 per-category feature columns, in feature order.
CATEGORY_COLUMNS = (
    "c", "csharp", "cplusplus", "css", "go", "java", "javascript", "objectivec",
    "other", "php", "python", "ruby", "scala", "shell", "swift", "typescript",
)
# The 19 model features, in the order the clustering step uses them.
MODEL_FEATURES = ("repo_count", "commits", "languages") + CATEGORY_COLUMNS
# The 20 columns of a feature row.
FEATURE_TABLE_COLUMNS = ("author",) + MODEL_FEATURES

# Outlier bound: feature rows at or above this many commits are not clustered.
OUTLIER_BOUND = 100_000

# Segment names per cluster id, the fallback name, and the placeholder salary
# band per cluster id: [low, high) on a grid of SALARY_STEP. The fallback
# segment gets FALLBACK_SALARY.
SEGMENT_NAMES = {
    1: "High Variety and Production, Balanced Language Use",
    2: "Inexperienced Beginner",
    3: "Medium Variety, High Production, Python-Focused",
    4: "Medium Variety, High Production, JavaScript/CSS Focused",
}
FALLBACK_SEGMENT = "MISSED SOMETHING"
SALARY_BANDS = {
    1: (90_000, 120_000),
    2: (60_000, 85_000),
    3: (75_000, 90_000),
    4: (70_000, 100_000),
}
SALARY_STEP = 500
FALLBACK_SALARY = 1

# Segments hidden from the leaderboard, and its size per segment.
HIDDEN_SEGMENTS = (FALLBACK_SEGMENT, "Inexperienced Beginner")
LEADERBOARD_SIZE = 10

# Seeded choices.
SEED = 42
SAMPLE_FRACTION = 0.75
KMEANS_K = 4

# Display headings of the leaderboard report: (source column, heading).
REPORT_COLUMNS = (
    ("author", "author"),
    ("Cluster_Name", "skill_tier"),
    ("repo_count", "total_repos"),
    ("commits", "total_commits"),
    ("languages", "number_of_languages"),
    ("Estimated_Salary", "estimated_salary"),
)

# Row cap of the capped commit extraction (first rows in repository order).
COMMIT_ROW_CAP = 10_000_000
