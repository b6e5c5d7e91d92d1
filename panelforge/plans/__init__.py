"""Named jobs over the statement data set.

Every function here takes a Spark session and the folder that holds the data
set's tables, reads what it needs and returns the result as a DataFrame.
"""
