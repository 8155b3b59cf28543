"""Named jobs: each reads the shop tables from a folder and returns a DataFrame.

Every job takes ``(spark, folder)`` plus keyword parameters with the shop's
defaults, and leaves execution to the caller (nothing is collected).
"""
