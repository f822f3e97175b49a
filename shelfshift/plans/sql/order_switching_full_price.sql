-- Order switching between single orders at full price.
-- uses: variant_probabilities
SELECT * EXCLUDE (variant, subclass) FROM variant_probabilities WHERE variant = 'full_price'
