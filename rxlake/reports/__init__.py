"""Business reports, each implemented as a lazy DataFrame transformation."""
