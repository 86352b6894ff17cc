"""Revenue, product, customer and order reports that supplement the five marts."""
