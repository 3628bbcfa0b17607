SELECT piece_id, piece_cost FROM piece_costs
