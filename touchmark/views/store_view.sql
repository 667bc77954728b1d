SELECT * FROM (${located_conversions})
