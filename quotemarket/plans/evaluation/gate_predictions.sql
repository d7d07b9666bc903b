with latest as ({{current_predictions}}),
gated as (
    select id_case, target_variable, s.prediction as offer_score, if(s.prediction <= 0.5, null, p.prediction) as price
    from (from latest where model_kind = 'price') p
    left join (from latest where model_kind = 'presence') s using (id_case, target_variable)
)
select *, min(price) over (partition by id_case) as rank1_price
from gated where id_case not in (select id_case from gated where price < 0)
