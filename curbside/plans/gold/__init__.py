"""Jobs that build the daily tables and the scorecard, and publish the views over them."""
