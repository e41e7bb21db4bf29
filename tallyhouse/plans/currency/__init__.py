"""Currency conversion for chat requests. Failed requests are returned as rows with an error code."""
