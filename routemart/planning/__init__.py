"""Network planning: assigning outlets to suppliers and routes."""
