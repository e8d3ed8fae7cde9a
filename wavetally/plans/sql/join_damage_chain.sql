SELECT * FROM damage_chain
