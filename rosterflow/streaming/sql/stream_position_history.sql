SELECT * FROM post_intervals
