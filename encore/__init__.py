"""encore: implicit-feedback recommender training and evaluation as Spark jobs.

Tables of (user_id, track_id, count) play counts go in; dictionaries, bias and
popularity baselines, ALS factor models, top-k recommendations and ranking /
error metrics come out, all as DataFrames.
"""

__version__ = "0.1.0"
