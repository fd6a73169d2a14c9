"""ETL orchestration: staging files, refreshing the warehouse and publishing it."""
