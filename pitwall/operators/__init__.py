"""Racing business logic: functions that transform DataFrames into a DataFrame or database `Changes`."""
