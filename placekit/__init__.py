"""placekit: point-of-interest data engineering on Spark DataFrames.

Raw map elements and staged CSV files become deduplicated, classified and
quality-scored place tables; reports summarize them; spatial jobs answer
radius and nearest-place searches for whole tables of requests; grounding
jobs build prompt context for a language model and resolve its replies back
to real places.
"""

__version__ = "0.1.0"
