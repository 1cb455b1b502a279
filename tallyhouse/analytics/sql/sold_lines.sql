SELECT * FROM described_lines WHERE is_sale AND in_calendar
