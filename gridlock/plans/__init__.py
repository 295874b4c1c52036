"""Jobs: each public function takes (spark, source folder, parameters) and returns a DataFrame."""
