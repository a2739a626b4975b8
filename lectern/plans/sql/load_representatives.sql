SELECT code_dpt AS dep, code_circ AS circo, nom, prenom, sexe FROM representatives
