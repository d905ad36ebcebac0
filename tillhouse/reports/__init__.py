"""Reports on the warehouse's detail tables: traffic, journeys, sales, data quality and estimates."""
