"""The presentation layer: the purchase mart and the delivery mart."""
