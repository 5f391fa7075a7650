"""Reports on processed trips. Each takes a DataFrame of trips and returns a DataFrame.

Reports don't filter by date, so filter the input to the reporting period first. Unless a report
is documented as using finite values, its means ignore nulls, include zeros and negatives, and
propagate NaN and infinities.
"""
