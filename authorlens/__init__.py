"""authorlens: segment software authors by commit activity on Spark.

From commit counts per author and repository and bytes per repository and
language, the package builds per-author features, splits them reproducibly,
standardizes and clusters them with k-means, names the segments, attaches
placeholder salary figures and ranks the leading authors in each segment.
Every step is a DataFrame-to-DataFrame function; ``authorlens.plans`` wires
them to tables for batch and streaming jobs.
"""

__version__ = "0.1.0"
