"""Process saved JSON API responses from a product catalogue and a container registry."""
