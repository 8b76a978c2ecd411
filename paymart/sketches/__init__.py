"""Data sketches that approximate queries whose exact results would require a large shuffle."""
