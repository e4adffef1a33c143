"""Rating models: additive effects, plus the neighbourhood, latent factor and genre weight models built on them."""
