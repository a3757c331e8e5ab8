"""The five fraud detection rules and the report built from their hits."""
