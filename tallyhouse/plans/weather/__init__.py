"""Weather pipeline: aggregate raw hourly responses into a daily table and build dashboard panels from it."""
