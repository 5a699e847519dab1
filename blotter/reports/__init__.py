"""The four standard reports: street share, top months, zip income and nearest station."""
