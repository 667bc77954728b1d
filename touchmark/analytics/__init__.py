"""Analytics beyond the standard reports: activity, user journey, value, publisher and graph analyses."""
