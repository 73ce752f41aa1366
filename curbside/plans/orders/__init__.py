"""Jobs that price and book incoming orders."""
