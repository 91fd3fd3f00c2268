"""Reading and writing the lake layers."""
