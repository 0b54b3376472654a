"""The dates, codes and constants that define the study. Jobs use them as defaults."""

from datetime import date

# The snapshot date. Shops without a closing date are observed up to this date.
AS_OF = date(2026, 5, 1)
DAYS_PER_MONTH = 30.44

# The reference quarter for sales and foot traffic, and the reference date for population.
STUDY_QUARTER = "20241"
STUDY_DAY = date(2024, 1, 1)

# The data providers' industry codes for the restaurants studied and for the food sector.
RESTAURANT_INDUSTRY = "CS100001"
FOOD_SECTOR = "I2"

# Fallback opening dates: the national shop list has none, and some permits have invalid ones.
PORTAL_PERMIT_YMD = "20200101"
UNKNOWN_OPEN_YEAR = 2020

# Shops opened before this year form the training set; the rest form the test set.
CUTOFF_YEAR = 2015
SEED = 42
