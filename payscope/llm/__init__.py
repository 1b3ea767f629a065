"""Training-text preparation: filtering, de-duplication, packing and search over large document tables."""
