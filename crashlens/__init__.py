"""crashlens: road-collision analytics on Apache Spark.

The library loads the tables of a state crash-records extract (vehicles, persons, charges, damaged
property and licence endorsements and restrictions), cleans them and answers questions about fatalities,
injuries, hit-and-runs, alcohol, speeding, insurance and demographics. Every analysis is a lazy function
from DataFrames to a DataFrame built from Spark's own operators.
"""

__version__ = "0.1.0"
