-- The halo's order lines with their amount in cents.
-- uses: halo_orders
SELECT *, coalesce(round(100 * after_prefr_amount), 0)::BIGINT AS cents FROM halo_orders
