"""Column expressions shared by the plans: names, dates, distinguished names, links."""
