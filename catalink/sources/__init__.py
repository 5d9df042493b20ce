"""Reading inputs and writing deliveries."""
