"""Column -> Column helpers: calendar parts, threshold flags, exact means and parsers."""

from gridspike.functions.calendar import (
    calendar_day, day_of_week, day_type, floor_hour, hour_of_day, month_num, ntz_literal,
    period_flag, peak_flag, season, shift_hours, weekday_name, year_month,
)
from gridspike.functions.flags import (
    demand_bucket, extreme_price_flag, negative_flag, spike_flag, temp_extreme_flag,
)
from gridspike.functions.numeric import (
    count_where, mean_double, mean_rounded,
)
