"""The gold layer: published tables that analysts query by name, and the standard reports built on them."""
