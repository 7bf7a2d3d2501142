"""Models trained on ship movement data, each fitted, saved and applied with Spark."""
