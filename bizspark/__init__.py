"""bizspark: business analytics on Spark DataFrames.

Every job is a function from DataFrames (or a folder of tables) to a
DataFrame, planned by Catalyst; nothing is collected to the Spark driver
except bounded metadata (bucket borders, a handful of category values).
"""

__version__ = "0.1.0"
