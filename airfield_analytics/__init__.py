"""Airfield analytics on Spark: countries, their airfields and runways.

Load raw tables as typed, validated DataFrames; look countries up by code
or name; report the countries with the most and fewest airfields, the
runway surfaces of each country and the most common runway identifiers;
follow the airfield edit feed in batch or as a stream. Every operator is a
plain function from DataFrames to a lazy DataFrame built from Spark's
built-in operators.
"""

__version__ = "0.1.0"
